"""Graphs derived from comments: reply trees and the user-to-user reply network."""

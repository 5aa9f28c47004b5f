"""Tests for the threadtone library."""

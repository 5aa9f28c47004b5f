"""Streaming jobs that update tables incrementally as comment records arrive.

Collection runs can arrive days late and their comments must still be counted, so no job uses a watermark. Each job
takes a stream and an output folder, stores its checkpoint in that folder, and resumes from it on restart.
"""

"""Structured Streaming versions of the split and of the hourly and 15-minute demand tables.

Sources are folders of raw trip files read as a file stream. Progress lives in a checkpoint
folder, so a stopped query restarted on the same checkpoint resumes where it left off and
never counts a file twice.
"""

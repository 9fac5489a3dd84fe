"""Structured Streaming jobs over files that land in a folder.

Progress lives in each query's checkpoint folder, so a restarted job resumes
where it stopped and counts nothing twice.
"""

"""Structured Streaming jobs.

Each job processes all new input files and then stops. Progress is checkpointed in `store`, so
rerunning a job, on a schedule or after a failure, resumes where it left off.
No job uses a watermark, because all must handle arbitrarily late data. State is therefore kept
in tables rather than in a state store that would grow without bound.
"""

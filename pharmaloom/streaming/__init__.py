"""Streaming jobs.

Each job monitors a source directory for new files, processes them in micro-batches and returns its
stored result once it has caught up. Rerunning it with the same ``out_dir`` resumes from its
checkpoint without losing or duplicating rows. If its ``Pace`` has an ``interval``, it
keeps running instead.

No watermarks are used: late-arriving declarations and statements are always processed.
"""

"""Structured Streaming jobs.

Each ``start_*`` function returns an active query. It runs until stopped or, with
``until_caught_up``, until it has processed the data available at startup. Restarting with the same
``progress_dir`` resumes from the checkpoint. No job uses a watermark, so late data is never dropped.
"""

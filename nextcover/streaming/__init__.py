"""Tables maintained incrementally with Structured Streaming.

Each writer builder takes a stream and a store and returns a configured writer. Start it with any trigger, or pass it
to :func:`nextcover.streaming.files.run_available_now`. Checkpoints are kept in the store, so a stream restarted on
the same store resumes where it stopped. No watermarks are used, because late data must never be dropped.
"""

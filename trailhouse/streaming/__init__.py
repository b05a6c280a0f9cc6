"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplicates.

A job stores its tables and checkpoint under the ``root`` directory passed to its constructor. Its
``start`` method takes the input stream and the arguments of ``DataStreamWriter.trigger``, such as
``availableNow=True``, and returns the running query.
"""

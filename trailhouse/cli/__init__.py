"""The ``trailhouse`` command-line interface for running jobs manually or from a scheduler."""

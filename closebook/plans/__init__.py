"""Multi-step jobs that load, build, refresh and export stored tables."""

"""Multi-step jobs that build, check, repair and incrementally update the warehouse."""

"""Distributed implementations of operations that Spark would otherwise run in a single task."""

"""Deployable jobs, each connecting a source, a transformation and its sinks."""

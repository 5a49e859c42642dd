"""Reports on stored model responses. These jobs make no model calls."""

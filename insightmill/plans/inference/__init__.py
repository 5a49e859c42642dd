"""Jobs that run model inference on reviews."""

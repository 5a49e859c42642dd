"""Jobs that chain evaluation, promotion, deployment and monitoring."""

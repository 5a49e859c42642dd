"""Jobs that score prompt versions against labelled examples and compare them."""

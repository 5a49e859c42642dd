"""Extract insights from text with a language model, evaluate prompts and monitor the results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""skillscope: a Spark-native labour-market skills observatory.

The package reads landed job-search responses, developer-survey lines, saved
course-catalogue pages and small lookup tables, maps free-form skill names to a
canonical vocabulary and builds the warehouse tables and reports that answer
which skills are in demand, how they pay, where the jobs are and where to learn
them.  Every step is a DataFrame transformation planned by Catalyst.
"""

import sys

from pyspark import cloudpickle

# Python steps travel to the workers with their code, so that a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

"""linepulse: production-line telemetry analytics on Spark.

Machine messages are parsed and flattened into sensor readings; readings are cleaned,
resolved to their current version and turned into per-workstation, per-product and
per-job-operation results (rank correlations, resampled and lagged series, anomaly bands,
profiles, models, batch and session assignment). Every job is a Spark DataFrame plan.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions run by Python workers (grouped pandas steps) are shipped with the task, so the
    # package need not be installed on executors.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

"""Card-transaction risk analytics on Spark.

Raw transaction lines are profiled, converted and loaded; leakage-free
behavioural features are built per card with event-time windows; models are
evaluated under a business cost, promoted through a rule gate, audited across
customer groups and monitored for drift; live requests are scored with keyed
streaming state.  Every job is a DataFrame, Spark SQL, Structured Streaming or
Spark ML plan.
"""

__version__ = "0.1.0"

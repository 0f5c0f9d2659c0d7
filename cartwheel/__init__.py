"""cartwheel: clickstream and customer analytics on Spark DataFrames.

From a raw log of view, cart and purchase events the library builds clean
event facts, timeout-split sessions, product and category dimensions,
customer profiles, RFM segments, cohort churn and type-2 histories, and
answers funnel, retention and category questions through reusable measures.
Every function takes and returns DataFrames; I/O lives in ``sources`` and
``streaming``; ``plans`` wires the tables together.
"""

__version__ = "0.1.0"

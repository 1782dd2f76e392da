"""ledgerlens: retail invoice-line analytics as Spark DataFrame jobs.

Delivered batches of invoice lines are read with a declared schema, exact
repeats are removed, every line is classified (sale, return, service,
adjustment, voucher, anomaly) and the marts, customer profiles, segments,
risk scores, KPIs, opportunities and a reconciliation report are built with
the DataFrame API so that Catalyst and AQE plan the work.
"""

from ledgerlens.config import Params

__all__ = ["Params"]

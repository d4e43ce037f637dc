"""cartpath: e-commerce customer-journey analytics on Spark DataFrames.

Two families of jobs read raw web sessions, page views, app events, orders
and the listing catalog:

* visitor funnels (``cartpath.plans.cohorts`` and ``cartpath.plans.funnels``):
  new-visitor cohorts, first-touch attribution and shopping funnels;
* bought-versus-viewed analysis (``cartpath.plans.purchases`` and
  ``cartpath.plans.reports``): which products buyers viewed in the sessions
  that led to an order, and what that says about affinity and timing.

``cartpath.jobs`` has one function per named job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

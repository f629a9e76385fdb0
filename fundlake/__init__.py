"""fundlake: a Spark-native medallion pipeline for investment-fund analytics.

Raw regulator fund reports, the fund registry, central-bank rate series, market
closes and an asset manager's customer ledger are cleaned into silver tables,
modelled into gold dimensions and facts, summarised into reporting marts and
served as dashboard datasets and analytical queries.  Every step is a
DataFrame -> DataFrame function, so Catalyst plans the whole chain and the
work scales out with the cluster.
"""

__version__ = "0.1.0"

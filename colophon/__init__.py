"""colophon: sales, stock and royalty analytics for a book publisher, on Spark.

The package turns raw back-office extracts (fiscal invoice lines, ERP document
exports, warehouse stock-history reports, print runs and registers) into
stock ledgers, unit costs, margins, consignment balances, launch cohorts,
customer segments and cross-system reconciliations.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the
whole chain; the runners in :mod:`colophon.jobs` load the tables from a folder
and call them.
"""

__version__ = "0.1.0"

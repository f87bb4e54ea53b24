"""hisab: personal-finance ledger analytics on Apache Spark.

Many ledgers are processed side by side.  Each ledger records income,
expenses in two currencies (GER in EUR, BD in taka) and investments,
and keeps a category tree per region.  The package posts raw entry logs,
imports and exports ledger files, and computes the cash-flow, wallet,
pivot, share and loan reports as DataFrame operators.

Layout:

- ``hisab.functions``: column expressions (dates, amounts, text).
- ``hisab.sources``: table readers, ledger-file readers and writers.
- ``hisab.operators``: DataFrame -> DataFrame report operators.
- ``hisab.plans``: end-to-end jobs that read tables and write results.
- ``hisab.streaming``: Structured Streaming versions of the posting jobs.
"""

__version__ = "0.1.0"

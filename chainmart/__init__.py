"""chainmart: an options-and-bars market data mart on Spark DataFrames.

Daily option-chain pulls and price bars for any number of instruments become
contract facts, gamma exposure, max pain, put/call ratios, implied-volatility
percentiles, flow signals, position valuations, ATR/ADX regimes, a wide daily
dashboard and data-quality reports.

Layout:
  functions/  Column-level helpers (rounding, symbol decoding, dollar gamma).
  sources/    Table schemas, readers, landed-document flattening, loads and sinks.
  operators/  DataFrame -> DataFrame transforms, one module per subject.
  plans/      End-to-end jobs and the named queries over a folder of tables.
  streaming/  Structured Streaming versions of the load and alert jobs.
"""

__version__ = "0.1.0"

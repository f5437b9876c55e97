"""Click-log analysis on Spark: visits, cohorts, distributions, samples, category rankings and page flow.

Jobs live in `visitflow.plans` (`jobs`, `reports`, `batch`, `ingest`), continuous versions in
`visitflow.streaming`, and the building blocks in `visitflow.operators`, `visitflow.sources` and
`visitflow.functions`. Run `python -m visitflow --help` for the command line.
"""

__version__ = "0.1.0"

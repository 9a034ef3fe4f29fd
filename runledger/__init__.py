"""runledger: rule-driven processing of sequencing-run metadata on Spark.

Hub exports list sequencing runs; rules pick runs; every pick becomes a
process that moves through four stages (fetch, analysis, submission,
archival).  The package expresses each step of that workflow as a
DataFrame or Structured Streaming job:

* ``sources``   - readers for the workflow tables, hub exports and job logs
* ``functions`` - column expressions shared by the jobs (stripping, stage
  states, sequencer names, XML escaping)
* ``operators`` - the relational jobs: selection, attributes, stages,
  ledger, reports, logs, artifacts, documents, tools
* ``plans``     - whole passes built from the operators (selection pass and
  the four stage jobs)
* ``streaming`` - continuous selection and continuous readiness
* ``entrypoints`` - one ``(spark, tables_dir)`` function per query
"""

__version__ = "0.1.0"

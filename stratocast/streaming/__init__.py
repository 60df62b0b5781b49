"""Incremental versions of the pipeline on Structured Streaming.

Every stream runs with ``trigger(availableNow=True)``: it processes all input
available at start, in as many micro-batches as the source limits allow, and
stops. Progress lives in the checkpoint folder, so a stopped stream resumes
where it left off. Each stream's final result equals the batch job over the
same input, whatever the batch split or arrival order:

* order-insensitive reductions (earliest reading per day, latest reading per
  location, sums and counts) are kept in Spark's state store, or as per-batch
  partial results reduced again on read;
* sinks that must not see a payload twice deduplicate against what is
  already written, restricted to the dates a batch touches;
* ledgers are recomputed for the places a batch touches, from the run's first
  ledger and their daily series, and saved as a new snapshot, so a replayed
  batch changes nothing.
"""

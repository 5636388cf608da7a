"""Streaming jobs.

Each job takes a `checkpoint` directory on shared storage and resumes from it. Late records are
never dropped. Order-independent aggregations use Spark's state store. The other jobs append each
micro-batch to a table and run the batch operators on completed logs, so a skewed case or partition
is split across tasks just as it is in a batch job.

Output tables converge to the batch result regardless of delivery order. If records arrive in order
within each partition, however far it lags, each result is also written and published only once.
Otherwise the result is replaced in full.

Every write has a batch ID, so retries after a failure are idempotent. This also ties each output
to one checkpoint: a job that starts from a new checkpoint needs new outputs.
"""

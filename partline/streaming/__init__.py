"""Structured Streaming forms of the change, command, price, counter and
feed jobs.  Each reads its table as a file stream with a declared schema,
keeps progress in a checkpoint, and writes every micro-batch idempotently,
so a stream stopped and started again ends with the same rows as the batch
job over the same input."""

"""Readers and writers: stored tables, raw CSV batches, price state, versioned listings tables and JDBC export."""

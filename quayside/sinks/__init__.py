"""Writers: day-partitioned tables, idempotent per-batch folders and topics."""

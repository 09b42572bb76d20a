"""Writers for sorted indexes, text shards, quarantined rows and atomically updated tables."""

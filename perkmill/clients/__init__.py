"""Client identity data: loyalty snapshots, the bank's client history and app accounts."""

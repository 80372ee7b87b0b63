"""Initial, incremental and corrective loads of the fact table, all subject to its schema contract."""

"""Entity resolution: player id audits and corrections, and team code lineage."""

"""Multi-step jobs composed from the operators (migration, maintenance, intake)."""

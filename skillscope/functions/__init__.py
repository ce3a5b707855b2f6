"""Column expressions and small per-row helpers (HTML walking) used by the plans."""

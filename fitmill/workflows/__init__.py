"""End-to-end workflows for any table, configured by column roles and settings. Jobs in `plans` are presets of these."""

"""Load plans: jobs that write several tables in dependency order and can resume after an interruption."""

"""Job entry points that execute a plan and write its outputs. All jobs are safe to restart."""

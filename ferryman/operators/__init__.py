"""DataFrame operators: migration, rules, comparison, judging, reconciliation, profiles."""

"""Jobs built from the operators: profile, changes, payloads, reports and runs."""

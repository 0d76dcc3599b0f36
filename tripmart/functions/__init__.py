"""Column-level building blocks: business rules, audit checks, warehouse keys."""

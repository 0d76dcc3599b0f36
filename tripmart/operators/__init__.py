"""DataFrame operators: validation, facts, dimensions, star joins, reports, audits and the fare model."""

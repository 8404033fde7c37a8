"""DataFrame operators: validation, states, matching, history, checklists, pages and models."""

"""Where rows come from and go to: delivered tables, their layouts, and the mart's stored tables."""

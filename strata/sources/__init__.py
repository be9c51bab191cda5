"""Where rows come from and go to: named tables and landing folders."""

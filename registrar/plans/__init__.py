"""Query plans over the registration tables, one function per job."""

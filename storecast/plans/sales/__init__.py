"""Sales reports over the ticket feed and the store dimension."""

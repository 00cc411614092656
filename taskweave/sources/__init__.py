"""Sources: landed tables, the recorded page log and the tracker's REST API."""

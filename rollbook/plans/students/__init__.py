"""Student matching: duplicate accounts and study groups."""

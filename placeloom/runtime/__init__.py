"""What jobs need from their surroundings: a session, size settings and shared storage."""

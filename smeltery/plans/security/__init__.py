"""Access control and user activity audits."""

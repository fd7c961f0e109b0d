"""Sources for messages, schemas and job configuration."""

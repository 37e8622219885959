"""Input dataset definitions, file formats and job output storage."""

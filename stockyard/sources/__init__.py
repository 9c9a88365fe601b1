"""Table schemas and readers, the request log, exports, table copies and
versioned publishing."""

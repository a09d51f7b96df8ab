"""Writers: raw landing, chunked files, CSV exports, replaced tables and the audit log."""

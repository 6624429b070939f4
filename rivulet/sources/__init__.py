"""Sources: tables, numbered text lines, message-queue records and watched folders."""

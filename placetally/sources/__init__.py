"""Readers and writers: input tables, landed text lines, staged CSV layouts,
workbooks, and the versioned table store of the warehouse."""

"""End-to-end jobs, from input directories to published tables. Each can be interrupted at any point and rerun."""

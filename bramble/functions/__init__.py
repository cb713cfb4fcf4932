"""Column expressions evaluated inside the jobs (all JVM-side, codegen-friendly)."""

"""Writers: raw landing, canonical upserts, serving export and versioned publishing."""

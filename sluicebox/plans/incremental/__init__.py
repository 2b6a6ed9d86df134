"""Update stored layers incrementally, batch by batch, without a full rebuild."""

"""Business settings in one place.

Every value that must equal the established business rules is written here
in plain text, in its natural order, so that jobs can be configured without
touching operator code. ``as_of`` dates are always parameters, never the clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import lcm


@dataclass(frozen=True)
class Window:
    """A preset chart window: lines with invoice_date >= anchor - days."""

    name: str
    days: int


@dataclass(frozen=True)
class Settings:
    # Packs per carton by SKU; any other SKU uses default_pack_size.
    pack_sizes: tuple[tuple[str, int], ...] = (("STARTER DECK", 120),)
    default_pack_size: int = 720

    # Preset windows: "months" are 182.5, 91.25 and 30.42 days cut to whole days.
    windows: tuple[Window, ...] = (
        Window("6_month", 183),
        Window("3_month", 92),
        Window("1_month", 31),
    )

    # The distributor's in-house account, removed before charts (exact match).
    excluded_accounts: tuple[str, ...] = ("Kedaimas Prima Niaga, PT",)

    # Country appended to geocoding addresses.
    country: str = "Indonesia"

    # Main SKUs shown in the product bar charts, in display order.
    main_skus: tuple[str, ...] = ("Starter Deck", "Booster A", "Booster B")

    # SKU rules for direct-report headers: first hit on the upper-cased header wins.
    sku_rules: tuple[tuple[str, str], ...] = (
        (" A", "BOOSTER A"),
        (" B", "BOOSTER B"),
        ("STARTER", "STARTER DECK"),
    )

    # Base colours of the display SKUs, and the colours other SKUs take in name order.
    sku_colors: tuple[tuple[str, str], ...] = (
        ("Starter Deck", "#0068BD"),
        ("Booster A", "#101214"),
        ("Booster B", "#fa0729"),
    )
    other_sku_colors: tuple[str, ...] = ("#00BD33", "#c5704b", "#BD009C", "#8B4513", "#8B8113")

    # Stack position of the display SKUs; other SKUs follow from 4 in name order.
    sku_stacks: tuple[tuple[str, int], ...] = (
        ("Starter Deck", 1),
        ("Booster A", 2),
        ("Booster B", 3),
    )

    # Province and city colours, assigned in name order, wrapping around.
    region_palette: tuple[str, ...] = (
        "#ED5565", "#006B72", "#FF8000", "#142F4B", "#881E00", "#44B5BC", "#FFBF41", "#0669B4",
        "#CC4D8B", "#00A37B", "#A1B746", "#693E00", "#005700", "#76079C", "#5D9CEC", "#6C6DA3",
    )

    # Month colours of the mobile country chart, in month order, wrapping after seven.
    month_palette: tuple[str, ...] = (
        "#032762", "#064181", "#0B5EA3", "#367DC6", "#609EE9", "#7DB0F0", "#B1D0F6",
    )

    # Segment names, best mean RFM score first.
    segment_names: tuple[str, ...] = (
        "The Star Performer", "High Spender", "Loyal Spender", "Low Spender",
    )
    # Segment colours for RFM documents as (segment, colour, light colour); the light
    # colour marks the mean-line-age bars.
    segment_colors: tuple[tuple[str, str, str], ...] = (
        ("The Star Performer", "#5D9CEC", "#C5E0FF"),
        ("High Spender", "#ED5565", "#FFCFD5"),
        ("Loyal Spender", "#FF9B21", "#FFDFB6"),
        ("Low Spender", "#14404B", "#CFCFCF"),
    )

    # Chain keyword in upload file names, and customer-master keyword.
    chain_keyword: str = "kedaimart"
    master_keyword: str = "customer"

    # Master workbook sheet names.
    direct_master_sheet: str = "Non-Kedaimart"
    chain_master_sheet: str = "Kedaimart"

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def carton_divisor(self) -> int:
        """Least common multiple of all pack sizes: sums of packs weighted by
        divisor / size are exact integers of 1/divisor cartons."""
        return lcm(self.default_pack_size, *(size for _, size in self.pack_sizes))

    def window(self, name: str) -> Window:
        for w in self.windows:
            if w.name == name:
                return w
        raise ValueError(f"unknown window {name!r}")


DEFAULT = Settings()

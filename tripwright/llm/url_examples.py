"""A small table of labelled URLs that the URL filter is trained on: invented addresses of typical kinds."""

#: Hosts of sites that bring no usable text: gambling, pills, adult, spam, trackers and link farms.
BLOCKED_HOSTS = """
casino-bonus.com royal-casino.net online-casino-games.org casinowin777.com win-big-casino.net
free-bets-today.com bet365-offers.net sports-betting-tips.org freebets4u.com best-bets.info
poker-jackpot.com slots-win.net lucky-slots.org jackpot-win.com poker-free-chips.net
cheap-pills-online.com pills-shop.net buy-cheap-meds.org viagra-cheap.com discount-pharmacy-pills.net
weight-loss-pills.info cheap-replica-watches.com cheap-rolex.net payday-loans-fast.com easy-loans-cash.org
adult-cams.com xxx-videos.net sexy-chat.org hot-singles-dating.com porn-tube-free.net
ads-server.com ad-track.net tracker-ads.org click-track.com adserv-banner.net popup-ads.info
spam-links.com link-farm.net seo-spam-farm.org backlinks-farm.com free-traffic-farm.net
free-download-crack.com warez-keygen.net serial-crack.org torrent-free-movies.com win-free-iphone.net
""".split()

#: Hosts of ordinary sites.
ALLOWED_HOSTS = """
daily-news.com citynews.net morning-herald.org weather-report.com local-times.net evening-post.org
university-press.org physics-dept.edu openlibrary-notes.org history-archive.net museum-guide.com
cooking-with-anna.com garden-diary.net hiking-trails.org travel-notes.com photo-journal.net
python-docs.org linux-help.net dev-handbook.com code-review-notes.org database-manual.net
health-service.org hospital-info.net school-district.org town-council.net public-library.org
bookshop.com furniture-store.net bike-repair.com music-school.org theatre-club.net
tierheim.de rathaus.de buchladen.de wetterdienst.de zeitung-heute.de
mairie.fr librairie.fr jardin-botanique.fr cuisine-maison.fr journal-local.fr
ayuntamiento.es biblioteca.es recetas-caseras.es noticias-hoy.es senderismo.es
alder.com birchwood.net thornton.org hendreth.com orinstead.net wharton.org ridley.com
tanner.net inglenook.org lyonesse.com stanhope.net erith.org anstruther.com heathrow.net
""".split()

#: Both kinds occur under these subdomains and with these paths, so that neither tells them apart.
SUBDOMAINS = ("", "www.", "m.", "blog.")
PATHS = ("", "/", "/en/12", "/de/845.html", "/fr/301?page=2", "/es/77/", "/about", "/2024/05/some-article-title", "/index.html#top")


def labelled_urls() -> list[tuple[str, int]]:
    """(url, blocked) for every host, each under one subdomain and two paths in turn."""
    out = []
    for blocked, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS)):
        for i, host in enumerate(hosts):
            for path in (PATHS[i % len(PATHS)], PATHS[(i + 4) % len(PATHS)]):
                out.append((f"https://{SUBDOMAINS[i % len(SUBDOMAINS)]}{host}{path}", blocked))
    return out
